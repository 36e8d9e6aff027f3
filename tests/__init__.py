"""Warehouse tests. Set TEST_DATA_DIR to the directory that contains the sample datasets."""
