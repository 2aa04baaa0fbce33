"""Machine learning estimates of business models, daily profiles, fuel types, output and prices."""
