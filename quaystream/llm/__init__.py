"""Preparing text corpora for language-model training: filtering, deduplication,
decontamination, packing, sharding and web-archive derivatives, as Spark jobs."""
