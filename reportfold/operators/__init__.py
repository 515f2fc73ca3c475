"""Report operators: profiles, country standardization, imputation, survivors, cross-era tables."""
