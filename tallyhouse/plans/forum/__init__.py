"""Forum research: posting activity, author geolocation and news sharing."""
