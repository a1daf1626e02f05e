"""Preparing text corpora for language-model training: search, cleaning, de-duplication,
mixing, packing and sharding. Each module holds one operation over a table of documents
(or vectors) and the job that applies it to a folder of tables."""
