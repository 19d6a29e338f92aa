"""Column roles of the payment tables.

These names are the interface between the raw tables and every job; each
function that uses them also takes them as arguments.
"""

TRANSACTION_ID = "TransactionID"
TIME = "TransactionDT"
LABEL = "isFraud"
CLIENT = "ClientID"
SPLIT = "split"

# Client key parts, in the order they are joined into ClientID.
KEY_PARTS = ["card1", "card2", "card3", "card4", "card5", "card6", "addr1", "addr2", "P_emaildomain"]
KEY_SEPARATOR = "-"
# Placeholder for a missing text key part; numeric parts get -1.
UNKNOWN = "unknown"

# Profile attributes taken from a client's earliest row.
PROFILE_CATEGORICAL = ["card4", "card6", "P_emaildomain"]
PROFILE_NUMERIC = ["C1", "C2", "C3", "C4", "C5"]
# The 20 per-event features, in model input order.
EVENT_FEATURES = ["TransactionAmt"] + [f"V{i}" for i in range(1, 20)]

# Columns that are never features for the per-payment baselines.
NON_FEATURES = [LABEL, TRANSACTION_ID, TIME, CLIENT]

SPLITS = ["train", "val", "test"]
# Fractions of the time span where val and test begin.
SPLIT_FRACTIONS = (0.7, 0.85)

# Default sequence length of a client sample.
MAX_SEQ_LEN = 100
# Buckets of the stable category hash.
HASH_BUCKETS = 100
