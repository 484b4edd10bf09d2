"""Operators that prepare text for training language models.

Each module holds one operator on a table of documents, vectors or pages:

    sentencepiece_codec  token ids of whole texts, and texts of token ids
    token_counts         how many tokens a model makes of each text
    quality_rules        a threshold table on length, symbols, stop words and lines
    quality_model        a classifier on hashed word n-grams
    page_text            the main text of web pages
    backoff_model        word n-gram probabilities with Katz backoff
    impact_search        exact nearest vectors by inner product
    curve_shards         shards in the order of a Hilbert curve
    source_mix           sampling sources to target weights
    simhash_groups       groups of near-copies by SimHash
    source_divergence    how far sources differ in their words
    toxicity             a recurrent network that finds toxic passages
    filter_audit         what each filter of a chain removes, in every order

``jobs`` applies each to the tables of a folder.
"""
