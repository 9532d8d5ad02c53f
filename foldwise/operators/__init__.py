"""Generic DataFrame operators, independent of the ratings and biopsy datasets."""
