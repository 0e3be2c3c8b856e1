"""Ready-made contracts, lookups and curation recipes for six retail landing tables."""

from batchwright.retail.contracts import CONTRACTS, TABLES, contract_for
from batchwright.retail.lookups import CITY_NAMES, COUNTRY_NAMES, GENDER_CODES

__all__ = ["CITY_NAMES", "CONTRACTS", "COUNTRY_NAMES", "GENDER_CODES", "TABLES", "contract_for"]
