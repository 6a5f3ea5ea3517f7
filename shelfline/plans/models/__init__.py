"""Models trained on warehouse data to impute missing values and flag outliers."""
