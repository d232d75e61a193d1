"""Sales marts by store, product and bill. All marts use net revenue."""
