"""Preparing text corpora for language-model training: duplicate removal, benchmark
decontamination, quality and toxicity scores, personal data, and tokenisation.

Each module holds one operator with a general interface (DataFrames in, a DataFrame
out).  ``queries`` applies them to a folder of tables with production settings.

Shared rules: a NULL text is an empty text.  Columns other than the id and the text are
never read, so extra columns may have any name.  An empty table gives an empty result.
Intermediate tables that several steps read are written to the folder named by
``spark.checkpoint.dir``, so a lost executor costs its running tasks only.
"""
