"""Jobs on biopsy measurements, from exploratory analysis to classifier comparison."""
