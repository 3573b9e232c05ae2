"""Operators that prepare text corpora for training language models.

Each module holds one operator: toxic spans (:mod:`toxicity`), quality rules
(:mod:`quality_rules`), a learned quality score (:mod:`quality_model`), token
files (:mod:`token_frames`), archive conversion (:mod:`archives`), URL filters
(:mod:`url_filter`), benchmark decontamination (:mod:`decontamination`),
boilerplate lines (:mod:`site_lines`), near duplicates (:mod:`jaccard_join`)
and byte-pair encoding (:mod:`prefix_bpe`). :mod:`queries` applies each of them
to a folder of tables.
"""
