"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator: language identification, quality ranking,
exact, substring, line and near-duplicate removal, URL filtering, byte-level
BPE tokenisation, benchmark decontamination and personal-data detection.
``queries`` applies them to a folder of Parquet tables.
"""
