"""Text vectorisers, linear text models, embedders and the isolation-forest detector."""
