"""Lookups used to standardise customer records.

The values are the retailer's published spellings and must stay exactly as
written here for curated output to match across systems.
"""

# Local city spellings and their English names.
CITY_NAMES: dict[str, str] = {
    "北京": "Beijing",
    "上海": "Shanghai",
    "广州": "Guangzhou",
    "深圳": "Shenzhen",
    "重庆": "Chongqing",
    "Lisboa": "Lisbon",
    "München": "Munich",
}

# Local country names and their English names (exact, case-sensitive match).
COUNTRY_NAMES: dict[str, str] = {
    "Deutschland": "Germany",
    "España": "Spain",
    "中国": "China",
}

# Gender spellings reduced to a one-letter code; any other value is kept.
GENDER_CODES: dict[str, str] = {
    "Male": "M",
    "male": "M",
    "m": "M",
    "Female": "F",
    "female": "F",
    "f": "F",
}

# The twelve garment groups of the product catalogue, in their usual spelling.
SUB_CATEGORIES: tuple[str, ...] = (
    "Accessories",
    "Coats and Jackets",
    "Dresses",
    "Knitwear",
    "Shirts and Blouses",
    "Shoes",
    "Sleepwear",
    "Sportswear",
    "Swimwear",
    "T-shirts and Tops",
    "Trousers and Jeans",
    "Underwear",
)
