"""Preparing text corpora for language-model training: filtering, deduplication, scanning,
sharding, packing and token storage, each as a distributed Spark job."""
