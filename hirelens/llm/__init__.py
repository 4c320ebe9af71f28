"""Text corpus preprocessing for language model training.

=====================  =====================================================================================
``quality``            scores documents with a kernel classifier over text statistics
``boilerplate``        removes lines shared by many pages of a site
``near_duplicates``    clusters documents by the Jaccard similarity of their word shingles
``decontamination``    detects benchmark items in documents, even when their passages are reordered
``packing``            packs tokenized documents into fixed-length sequences
``language_model``     scores documents using n-gram counts stored in a Bloom filter
``repeats``            removes long duplicate substrings using suffix sorting
``fingerprints``       fingerprints a text with anchors that are robust to edits elsewhere in it
``extraction``         extracts the article from a web page by comparing it with neighbouring pages
``sharding``           assigns documents to balanced shards, keeping linked documents together
=====================  =====================================================================================

Each operator is a function over DataFrames; ``queries`` applies them to the tables in a folder. All follow the input
conventions described in :func:`hirelens.llm.corpus.prepare_documents`.
"""
