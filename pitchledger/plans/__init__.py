"""Football domain logic, expressed as DataFrame transformations."""
