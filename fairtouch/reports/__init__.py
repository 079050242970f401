"""Path, event and spend reports, implemented as DataFrame transformations."""
