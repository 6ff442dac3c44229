"""Sentiment analysis for short social media posts with Apache Spark."""
