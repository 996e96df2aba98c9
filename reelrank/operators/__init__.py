"""Set-based building blocks: lookups, scoring and top-k, search, write rules, ALS and tuning."""
