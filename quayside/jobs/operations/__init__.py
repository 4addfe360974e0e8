"""Jobs that run the nightly loads and monitor them through their run reports."""
