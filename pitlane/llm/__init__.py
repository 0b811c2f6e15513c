"""Preparing text corpora for language-model training: extraction, filtering, deduplication,
decontamination, fingerprints, scoring, sharding and packing of documents at cluster scale."""
