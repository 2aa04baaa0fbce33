"""Reports that compare operators, fuels and units on volume, utilisation and market value."""
