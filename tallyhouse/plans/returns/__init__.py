"""Product return rates and hypothesis tests of the factors that affect them."""
