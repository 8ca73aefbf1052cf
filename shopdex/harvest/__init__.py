"""Extract listings and contacts from captured shop-finder pages."""
