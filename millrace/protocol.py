"""Protocol constants shared by producers, workers and consumers."""

# Default topic names.
MESSAGE_TOPIC = "first_topic"
TEXT_TOPIC = "streams-plaintext-input"
COUNT_TOPIC = "streams-wordcount-output"
TASK_INPUT_TOPIC = "json-input"
TASK_OUTPUT_TOPIC = "json-output"
STATUS_TOPIC = "json-status"

# Default names of the logs that hold all request topics and all of their reply topics.
REQUEST_LOG = "requests"
REPLY_LOG = "replies"

# Reply topic naming: per input topic for typed workers, per call for RPCs.
RETURN_SUFFIX = "_return"
TASK_REPLY_TOPIC = STATUS_TOPIC + RETURN_SUFFIX
PRIVATE_TOPIC_PREFIX = "rpc-replies-"
PRIVATE_TOPIC_PATTERN = PRIVATE_TOPIC_PREFIX + ".*"
# Default names of the shared reply topic and the topic that consolidates private reply topics.
SHARED_REPLY_TOPIC = "inbox-batch"
COLLECTED_REPLY_TOPIC = "inbox-collected"

# Routing headers, and the sentinel return topic that suppresses the reply.
RETURN_TOPIC_HEADER = "return_topic"
CORRELATION_HEADER = "correlation_id"
NO_REPLY = "NO"

# Dead-letter topic suffix and error header for requests whose handler failed.
DEAD_LETTER_SUFFIX = "_dead"
ERROR_HEADER = "error"

# Task states.
INITIAL = "INITIAL"
PENDING = "PENDING"
OK = "OK"
CHANGED_STATE = "Changed"

# Task flow defaults: the action, the worker IDs, and the replies required to complete a task.
DEFAULT_ACTION = "TEST"
WORKERS = ("1", "2")
QUORUM = 2

# Default lookup key for store queries.
DEFAULT_WORD = "world"
