"""The star schema as pure transformations: four dimensions, the sales fact and their variants."""
