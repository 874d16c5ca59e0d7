"""Operators for preparing LLM training corpora: scoring, filtering, deduplication and tokenisation.

All operators follow these conventions; see each docstring for operator-specific behaviour:

* They read the columns named by ``text_col`` and ``id_col``. Ids are integers.
* Every input row gets a result, including duplicate rows. Empty input produces empty output.
* An output column overwrites an input column of the same name. Other input columns do not affect the result.
* Texts are never truncated or split. A task holds a few megabytes of text at a time, or one text if that is larger.
"""
