"""Report exports: workbooks, a dataset, and the weekly run that generates and validates them."""
