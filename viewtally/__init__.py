"""Cleaning, ranking and analysis of trending-video exports on Apache Spark."""
