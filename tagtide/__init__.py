"""Hashtag, topic and country analytics for social-media posts on Apache Spark."""

__version__ = "0.1.0"
