"""The normalised export, the two top-ten reports, and rankings that extend them."""
