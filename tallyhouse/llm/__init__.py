"""Text corpus preprocessing for language model training. Nothing else in the library depends on this package.

| Module | Operator |
| --- | --- |
| `warc` | Write and read web archives, with segmented, chunked and revisit records |
| `language` | Identify languages with unigram models marginalized over all segmentations |
| `fingerprints` | Compare texts and locate edits with Merkle trees |
| `lines` | Remove boilerplate lines shared by many documents |
| `jaccard` | Cluster near-duplicate texts with an exact similarity join on word shingles |
| `embeddings` | Cluster near-duplicate vectors with a forest of spill trees |
| `mixing` | Resample sources to target weights |
| `tokens` | Count tokens |
| `packing` | Pack documents into training sequences |
| `sharding` | Assign records to shards using a versioned map of virtual slots |
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
