"""DataFrame-to-DataFrame analyses and transformations."""
