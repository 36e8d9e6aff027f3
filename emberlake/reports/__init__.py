"""Read-only reports on the incidents, the feed and the refresh runs."""
