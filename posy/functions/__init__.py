"""Column-level helpers."""

from posy.functions.labels import item_label, sorted_set, split_on_space

__all__ = ["item_label", "sorted_set", "split_on_space"]
