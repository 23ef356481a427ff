"""Television market reports: sales, share and price index by brand, size, price band and outlet."""
