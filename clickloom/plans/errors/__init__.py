"""Browser error processing, from raw captures to the error table and its reports."""
