"""Artist relationships used for featured artists and recommendations."""
