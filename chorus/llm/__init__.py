"""Preparing text corpora for language-model training.

Each module holds one operator over a table of documents (or vectors); `queries`
applies them to the tables of a folder with production settings.

topk           exact nearest neighbours by inner product, ball tree per shard
simhash        near-duplicate groups by SimHash distance
lines          removal of lines that other documents already hold
token_files    token ids as bit-packed blocks
language_model hashed maximum-entropy language model
sharding       shards under a byte limit by extendible hashing
packing        documents packed into sequences of fixed length
quality        document rules with verdicts per host
mixing         sources repeated to target weights
secret_spans   secrets found by patterns and a conditional random field
"""
