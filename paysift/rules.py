"""Business rules shared by ingest, Silver and backfill: allow-lists, domains, limits."""

# Bank codes accepted at ingest, in the order the ingest rules list them.
ACCEPTED_BANKS = [
    "SBI", "HDFC", "ICICI", "AXIS", "KOTAK", "PNB", "BOB", "CANARA",
    "UNION", "IDBI", "INDUSIND", "YES", "FEDERAL", "IOBK", "CENTRAL",
    "BOI", "UCO", "PAYTM", "AIRTEL", "JIOPMTS", "FINO", "NSDL",
    "IDFC", "BANDHAN", "RBL", "KARNATAKA", "SARASWAT", "TJSB", "ABHYUDAYA", "APMC",
]

# Fields every payment message must carry, in the order they are checked.
REQUIRED_FIELDS = [
    "transaction_id", "timestamp", "sender_bank_code", "sender_upi_id", "merchant_upi_id",
    "merchant_category_code", "amount", "currency", "upi_app", "status",
]

# Merchant categories (MCC, name) used when completing backfilled card rows.
MERCHANT_CATEGORIES = [
    ("5411", "Grocery Stores"), ("5812", "Restaurants"), ("5541", "Petrol Stations"),
    ("5912", "Pharmacies"), ("5311", "Department Stores"), ("5732", "Electronics"),
    ("7011", "Hotels"), ("4121", "Taxi Services"), ("5621", "Clothing"),
    ("7941", "Sports and Recreation"), ("8099", "Health Services"),
    ("5200", "Hardware Stores"), ("5944", "Jewellery Stores"),
    ("4814", "Telecom Services"), ("7832", "Movie Theatres"),
    ("5942", "Book Stores"), ("5651", "Family Clothing"),
    ("4111", "Local Transport"), ("7299", "Personal Services"),
    ("8011", "Doctors and Physicians"),
]

# Merchant tier slots; repeats weight the draw towards Tier 1.
MERCHANT_TIERS = ["Tier 1", "Tier 1", "Tier 1", "Tier 2", "Tier 2", "Tier 3"]

# Payer cities used for backfilled rows.
CITIES = [
    "Mumbai", "Delhi", "Bangalore", "Hyderabad", "Chennai", "Pune",
    "Ahmedabad", "Jaipur", "Lucknow", "Surat", "Nagpur", "Indore",
    "Bhopal", "Patna", "Vadodara", "Coimbatore", "Kochi", "Ranchi",
]

# Payment apps and device types.
UPI_APPS = ["GPay", "PhonePe", "Paytm", "BHIM", "AmazonPay", "WhatsAppPay"]
DEVICE_TYPES = ["Android", "iOS", "Web"]

CURRENCY = "INR"
MAX_AMOUNT = 200000          # ingest and Silver accept amounts in (0, MAX_AMOUNT]
HIGH_VALUE_AMOUNT = 10000    # Silver's is_high_value threshold
VELOCITY_WINDOW_SECONDS = 300
VELOCITY_THRESHOLD = 5       # this many payments in the window flags the last one
CHUNK_SIZE = 10000           # rows per backfill chunk and per Bronze file
BACKFILL_EPOCH = "2024-01-01 00:00:00"
BACKFILL_SOURCE = "card_backfill"
FRAUD_FAILED_SHARE = 0.7     # share of backfilled fraud rows marked failed

# Amount buckets: (upper bound inclusive, label); anything above is high_value.
AMOUNT_BUCKETS = [(100, "micro"), (500, "small"), (2000, "medium"), (10000, "large")]
# Risk bands on the upstream fraud score: strictly above the bound.
RISK_BANDS = [(5.0, "high_risk"), (2.0, "medium_risk")]
