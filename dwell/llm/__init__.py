"""Preparation of text corpora for language-model training.

Each module holds one operator over a ``documents`` table (``doc_id``, ``text`` and any other
columns): duplicate removal, near-duplicate and passage search, benchmark decontamination,
toxicity and licence scans, URL filters, token counts and sequence packing.
``dwell.llm.jobs`` binds them to tables with production parameters.
"""
