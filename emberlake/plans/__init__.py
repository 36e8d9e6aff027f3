"""The batch jobs that build and maintain the warehouse."""
