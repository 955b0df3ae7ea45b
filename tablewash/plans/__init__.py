"""The shop's cleaning rules, composed from the operators. Plans take and return DataFrames."""
