"""Trip domain logic: cleaning rules, data contracts, features and time-based splits."""
