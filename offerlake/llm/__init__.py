"""Jobs that prepare text corpora for training language models: filtering, removal of copies,
mixing, sharding, tokenizing and vector search over `documents` and `embeddings` tables."""
