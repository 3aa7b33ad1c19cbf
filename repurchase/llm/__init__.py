"""LLM training data preparation: filtering, deduplication, search, archives, tokenization and packing."""

from repurchase.session import pickle_module_by_value

pickle_module_by_value(__name__)
