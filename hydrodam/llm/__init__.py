"""Preparing text for language-model training: duplicate removal, language and
toxicity labels, tokens, mixing and main-text extraction, all as Spark jobs.

Each module holds one operator with a general interface, and a job that runs
it over a folder of ``documents``, ``embeddings``, ``pages`` and ``labels``.
"""
