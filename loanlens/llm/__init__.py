"""Preparing text corpora for language-model training.

Every operator takes and returns Spark DataFrames and has a job of the form
``job(spark, data_dir)`` over the tables ``documents`` (doc_id, text, lang,
source, n_chars), ``benchmark`` (item_id, text), ``pages`` (page_id, url,
html) and ``labels`` (doc_id, quality, toxic):

* ``decontamination`` - find and remove benchmark passages (word windows);
* ``near_duplicates`` - near-duplicate groups (set sketches, then full sets);
* ``secrets`` - credentials, told from copied examples by who owns them;
* ``bpe`` - exact byte-pair encoding and decoding;
* ``quality`` - word-level Kneser-Ney perplexity against trusted text;
* ``class_lm`` - class-based bigram scores (exchange clustering);
* ``language_id`` - character-level Kneser-Ney language identification;
* ``sharding`` - shards that all hold the same mixture of sources;
* ``winnowing`` - document fingerprints with match guarantees;
* ``url_rules`` - URL filters from written and mined association rules.
"""
