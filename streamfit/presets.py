"""Fixed settings of the crime-incident preset.

The learners and operators take column names and vocabularies as parameters; this module holds
the values the incident data uses so that jobs and tests share one definition.
"""

# Feature lists: naive Bayes, SVM and k-means read four features, the network three.
NB_FEATURES = ("pddis", "s0", "s1", "hour")
SVM_FEATURES = ("pddis", "s0", "s1", "hour")
KMEANS_FEATURES = ("pddis", "s0", "s1", "hour")
MLP_FEATURES = ("pddis", "s0", "s1")
HASHED_FEATURES = ("pddis", "s0", "s1", "hour", "minute", "year")

# Stream envelope: producer separator between envelopes (the three characters }\}) and the
# record field names f0..f8, bound in sorted order to the nine incident columns.
FRAME_SEPARATOR = "}\\}"
RECORD_KEYS = tuple(f"f{i}" for i in range(9))
RECORD_COLUMNS = (
    "dates", "category", "descript", "day_of_week", "pd_district",
    "resolution", "address", "x", "y",
)

# Hold-out rule: a row is held out when the first 8 hex digits of
# md5('<seed>:<batch_id>:<row_id>') fall below share * 16^8.
HOLDOUT_SEED = 42
HOLDOUT_SHARE = 0.2

# Learner settings.
NB_ALPHA = 0.01
SVM_ALPHA = 0.1
SVM_ETA = 0.01
MLP_HIDDEN = 100
MLP_ALPHA = 0.0001
MLP_LEARNING_RATE = 0.001
MLP_BATCH_SIZE = 200
KMEANS_K = 8

# Hashed feature vector width (2^18).
HASH_WIDTH = 262144
