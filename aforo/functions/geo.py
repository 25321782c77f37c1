"""Map projections."""

from pyspark.sql import Column
from pyspark.sql.functions import asin, atan2, cos, cosh, degrees, sin, sinh

# WGS 84 ellipsoid parameters, and the scale factor and false easting shared by all UTM zones.
_EQUATORIAL_RADIUS = 6_378_137.0
_FLATTENING = 1 / 298.257223563
_SCALE_FACTOR = 0.9996
_FALSE_EASTING = 500_000.0


def utm_to_lon_lat(
    easting: Column, northing: Column, zone: int
) -> tuple[Column, Column]:
    """Convert northern UTM coordinates (metres) to longitude and latitude (degrees) using Krueger's series (1912)."""
    n = _FLATTENING / (2 - _FLATTENING)
    radius = _SCALE_FACTOR * _EQUATORIAL_RADIUS / (1 + n) * (1 + n**2 / 4 + n**4 / 64)
    beta_coeffs = {
        2: n / 2 - 2 * n**2 / 3 + 37 * n**3 / 96,
        4: n**2 / 48 + n**3 / 15,
        6: 17 * n**3 / 480,
    }
    delta_coeffs = {
        2: 2 * n - 2 * n**2 / 3 - 2 * n**3,
        4: 7 * n**2 / 3 - 8 * n**3 / 5,
        6: 56 * n**3 / 15,
    }

    north = northing / radius
    east = (easting - _FALSE_EASTING) / radius
    xi = north - sum(
        c * sin(k * north) * cosh(k * east) for k, c in beta_coeffs.items()
    )
    eta = east - sum(
        c * cos(k * north) * sinh(k * east) for k, c in beta_coeffs.items()
    )
    conformal_lat = asin(sin(xi) / cosh(eta))
    latitude = conformal_lat + sum(
        c * sin(k * conformal_lat) for k, c in delta_coeffs.items()
    )
    return degrees(atan2(sinh(eta), cos(xi))) + (6 * zone - 183), degrees(latitude)
