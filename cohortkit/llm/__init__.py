"""Preparation of text for training language models.

Each module holds one operator with a general interface, and the job that
applies it to a whole table. Nothing else in the library imports this
sub-package.

- ``quality``        naive Bayes support vector quality classifier
- ``language``       language identification by rank-order n-gram profiles
- ``wrappers``       main text of web pages by inferred page wrappers
- ``simhash``        near duplicates by SimHash bit distance
- ``vector_links``   near-duplicate embeddings through a pivot-permutation index
- ``decontaminate``  benchmark passages in documents by spaced seeds
- ``licenses``       licence notices of files and directories
- ``chat``           conversations formatted into token-budgeted windows
- ``packing``        documents packed into fixed-length token sequences
- ``token_files``    token ids stored as directly addressable codes
- ``middle_fill``    documents rearranged to train filling in their middle
- ``collocations``   phrases of each language whose words belong together
- ``mixing``         sources mixed to target weights and dealt out to shards
- ``tokens``, ``components``, ``blocks``, ``top_rows``  what several of them share
"""
