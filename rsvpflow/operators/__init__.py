"""DataFrame -> DataFrame steps over RSVP records."""
