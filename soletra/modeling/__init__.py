"""Labels, features, classification and regression models, and evaluation. Data is always split by year."""
