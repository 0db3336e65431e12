"""Operators that prepare text corpora for language-model training.

`documents` holds one text per row (`doc_id`, `text`, `lang`, `source`).  Each
module has one operator that takes and returns DataFrames; `queries` applies
them to the tables of a dataset folder.

- `language_id`: language of a text by compression with per-language dictionaries
- `near_dedup`: groups of near-duplicate texts by MinHash and exact confirmation
- `sharding`: contiguous shards of near equal size that keep equal texts together
- `token_lengths`: exact histogram of encoded lengths and totals per context limit
- `suffix_dedup`: removal of long byte strings repeated across documents
- `license_scan`: license notices by word-bigram similarity
- `byte_bpe`: byte-level BPE encoding and decoding
- `decontaminate`: benchmark passages inside documents
- `chat_format`: chat records of any known layout as one training template
- `topk_search`: exact top-k inner-product search
"""
