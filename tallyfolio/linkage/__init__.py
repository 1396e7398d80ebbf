"""Record linkage for cases that exact matching misses: mistyped locators, duplicate suppliers, overlapping statements."""
