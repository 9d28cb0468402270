"""Test suite for dockclock. TEST_DATA_DIR points to the folder containing the sample tables."""
