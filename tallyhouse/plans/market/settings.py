"""The brands, segments and targets that the market reports cover."""

INDUSTRY = "Industry"
OVERALL = "Overall"
OWN_BRAND = "Aurvex"
RIVAL_BRAND = "Brelio"
BRANDS = ("Aurvex", "Brelio", "Cyndor", "Dovrin", "Elquor", "Fenzia")

# Reporting screen sizes and price bands in ascending order, and the mappings from the export's clusters to them.
SIZES = ("32", "40", "43", "50", "55-58", "65", "70", "75", "77+")
SIZE_MERGES = {"55": "55-58", "58": "55-58", ">75": "77+"}
BANDS = (
    "<500$",
    "500$-700$",
    "700$-800$",
    "800$-1000$",
    "1000$-1500$",
    "1500$-2000$",
    "2000$+",
)
BAND_MERGES = {
    "<200$": "<500$",
    "200$-300$": "<500$",
    "300$-500$": "<500$",
    "2000$-2500$": "2000$+",
    "2500$+": "2000$+",
}

# Premium tiers and the price bands in each. The tiers overlap.
TIERS = {"500$+": BANDS[1:], "1000$+": BANDS[4:]}

# The outlet with a dedicated table in the value map.
CHANNEL_OUTLET = "Remaining Retail"

# Maps online stores to the parent retailer they are reported under.
OUTLET_ALIASES = {"martovia.example": "Martovia"}

# Annual price index targets for `OWN_BRAND`: overall, and by screen size in inches.
OVERALL_TARGET = 67
SIZE_TARGETS = {"50": 90, "55": 75, "65": 64, "75": 69}
TARGETS = {OVERALL: OVERALL_TARGET, **SIZE_TARGETS}
