"""Statistical models of topics, hashtags and countries."""
