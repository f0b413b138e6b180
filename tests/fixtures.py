"""Hand-made feed payloads with known staged results. All ids, places and values are invented."""

# Weather: overlapping pulls, a newer NULL winning, a NULL hour, short, long, missing and empty arrays.
WEATHER_PULLS = {
    "2026-04-06 00:00:00": {
        "current_weather": {},
        "hourly": {
            "time": ["2026-04-06T00:00", "2026-04-06T01:00"],
            "temperature_2m": [11.0, 10.5],
            "precipitation": [0.0, 0.2],
            "wind_speed_10m": [4.0, 5.0],
            "relative_humidity_2m": [80, 82],
        },
    },
    "2026-04-06 00:15:00": {
        "current_weather": {},
        "hourly": {
            "time": ["2026-04-06T01:00", None, "2026-04-06T02:00"],
            "temperature_2m": [None, 9.9, 9.5, 1.0],
            "precipitation": [0.4],
            "wind_speed_10m": [6.0, 6.5, 7.0],
        },
    },
    "2026-04-06 00:30:00": {"hourly": {"time": []}},
}

# Transit: both edges of the on-time band, a correction, a bad delay, a missing trip and route,
# a stray array element, an empty stop list and a payload with renamed keys.
TRANSIT_PULLS = {
    "2026-04-06 08:15:00": {
        "Entities": [
            {"TripUpdate": {"Trip": {"TripId": "t1", "RouteId": "N"}, "Timestamp": 1775462400, "StopTimeUpdates": [
                {"StopId": "s1", "Arrival": {"Delay": -60}, "Departure": None},
                {"StopId": "s2", "Arrival": {"Delay": 100}},
                {"StopId": "s3", "Arrival": None, "Departure": {"Delay": 20}}]}},
            {"TripUpdate": {"Trip": {"TripId": "t2", "RouteId": "N"}, "Timestamp": 1775463000, "StopTimeUpdates": [
                {"StopId": "s1", "Arrival": {"Delay": 301}},
                {"StopId": "s2", "Arrival": {"Delay": "late"}}]}},
            {"TripUpdate": {"Trip": {"RouteId": "N"}, "Timestamp": 1775463000, "StopTimeUpdates": [
                {"StopId": "s9", "Arrival": {"Delay": 0}}]}},
        ]
    },
    "2026-04-06 09:15:00": {
        "Entities": [
            {"TripUpdate": {"Trip": {"TripId": "t1", "RouteId": "N"}, "Timestamp": 1775462400, "StopTimeUpdates": [
                {"StopId": "s2", "Arrival": {"Delay": 300}}]}},
            {"TripUpdate": {"Trip": {"TripId": "t3", "RouteId": "J"}, "Timestamp": 1775466000, "StopTimeUpdates": [
                {"StopId": "s1", "Arrival": {"Delay": -61}},
                {"StopId": "s3", "Arrival": {"Delay": 0}}]}},
            {"TripUpdate": {"Trip": {"TripId": "t4"}, "Timestamp": 1775466000, "StopTimeUpdates": [
                {"StopId": "s4", "Arrival": {"Delay": 10}}]}},
            7,
            {"TripUpdate": {"Trip": {"TripId": "t5", "RouteId": "K"}, "Timestamp": 1775466000, "StopTimeUpdates": []}},
        ]
    },
    "2026-04-06 09:30:00": {"entity": [{"id": "x"}]},
}

# Incidents: a status update, mixed case, an unknown and a missing status, a bad coordinate, an
# object where a scalar belongs, the end of a day, and a missing id, neighborhood and service.
INCIDENT_PULLS = {
    "2026-04-07 02:00:00": [
        {"service_request_id": "1", "requested_datetime": "2026-04-06T10:00:00.000", "status_description": "Open",
         "service_name": "Graffiti", "address": "1 Test St", "lat": "37.75", "long": "-122.5",
         "neighborhoods_sffind_boundaries": "Mission", "source": "Web"},
        {"service_request_id": "2", "requested_datetime": "2026-04-06T23:59:59.999",
         "status_description": "In Progress", "service_name": "Graffiti", "agency_responsible": "Works",
         "lat": "n/a", "long": "-122.25", "neighborhoods_sffind_boundaries": "Mission", "source": "Phone"},
        {"service_request_id": "3", "requested_datetime": "2026-04-06T12:00:00.000", "service_name": "Graffiti",
         "address": {"line": "3 Test St"}, "lat": "37.25", "long": "-122.75",
         "neighborhoods_sffind_boundaries": "Mission"},
        {"service_request_id": "4", "requested_datetime": "2026-04-06T13:00:00.000", "status_description": "Open",
         "service_name": "Noise"},
        {"requested_datetime": "2026-04-06T14:00:00.000", "status_description": "Open"},
    ],
    "2026-04-08 02:00:00": [
        {"service_request_id": "1", "requested_datetime": "2026-04-06T10:00:00.000", "status_description": "CLOSED",
         "service_name": "Graffiti", "lat": "37.75", "long": "-122.5",
         "neighborhoods_sffind_boundaries": "Mission", "source": "Web"},
        {"service_request_id": "5", "requested_datetime": "2026-04-07T03:00:00.000", "status_description": "Closed",
         "neighborhoods_sffind_boundaries": "Sunset"},
    ],
    "2026-04-09 02:00:00": [],
}
