"""Key columns shared across the library. Every key starts with the tenant."""

FILE_KEY = ["tenant", "path"]
DATASET_KEY = ["tenant", "dataset_id"]

# Keys for a processing step's input file, its output file, and the edge between them.
INPUT_KEY = ["tenant", "in_path"]
OUTPUT_KEY = ["tenant", "out_path"]
EDGE_KEY = ["tenant", "in_path", "out_path"]
