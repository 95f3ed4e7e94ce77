"""Jobs: staging loads, star-schema builds, the refresh workflow and the analyses."""
