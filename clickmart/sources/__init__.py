"""Reading, writing and ingesting the clickstream tables."""
