"""Preparation of text corpora for language-model training.

Each module holds one operator over the tables ``documents``, ``labels``, ``pages``,
``benchmark`` and ``conversations``, and the job that applies it to a whole table:

* ``quality_rules``      -- word statistics and a calibrated n-gram classifier of text quality
* ``substring_dedup``    -- long byte strings that an earlier document already has are removed
* ``url_filter``         -- allow and block rules for URLs, stated and mined
* ``decontamination``    -- documents that hold passages of a benchmark
* ``line_dedup``         -- later copies of repeated runs of lines are deleted
* ``personal_data``      -- spans of personal data, found by voting labelers
* ``importance_sampling``-- documents drawn by their likeness to a target corpus
* ``chat_format``        -- conversations as training text with a loss mask
* ``source_mixing``      -- documents repeated or thinned out until sources meet target weights
* ``simhash_dedup``      -- groups of near copies by 64-bit fingerprints
* ``minhash_dedup``      -- groups of near copies by the overlap of their word shingles
* ``hard_negatives``     -- rows of another label that score nearly as high as a positive
* ``token_alignment``    -- which tokens of two tokenizers cover the same text, and how often
"""

import sys

from pyspark import cloudpickle

# Python workers may not have this package installed; its functions are sent to them by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
