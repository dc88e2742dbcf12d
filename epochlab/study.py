"""Study conventions: frame rate, quotas, vocabularies and folder layout."""

from dataclasses import dataclass

FPS = 30
EPOCH_FRAMES = 600
CLIPS_PER_SUBJECT = 12
VIDEOS_PER_CLIP = 2
DEFAULT_SEED = 42

# The 10 Hz coding labels every third frame.
CODING_STEP = 3

# Speeds above this threshold are treated as sensor spikes.
MAX_SPEED_MPH = 200

# An epoch is rejected as too hard to annotate if any frame has one of these labels.
REJECTING_LABELS = (
    "Eyes Closed",
    "No Eyes Visible",
    "not_annotatable",
    "not_annotated",
)

# An annotation that contains only these labels is uncodable.
UNCODABLE_LABELS = ("No Eyes Visible", "not_codable")

# The first annotation pass, the second, and the labels published after an earlier mediation.
LABEL_SETS = ("old", "new", "mediation")

# Glance location labels.
ROAD_LABEL = "road"
OFF_ROAD_LABELS = ("left", "right", "mirror", "down", "dashboard")
GLANCE_LABELS = (ROAD_LABEL, *OFF_ROAD_LABELS)

# Keywords that identify the annotation type in a dataset name, and aliases for dataset names.
ANNOTATION_TYPES = ("glance", "steeringcontrol", "secondarytasks")
OTHER_TYPE = "other"
DATASET_SPELLINGS = {"steering control": "steeringcontrol"}

# Manual driving, adaptive cruise control only, and any higher level of automation.
AUTOMATION_LEVELS = ("L0", "L1", "L2")
SIGNALS = ("vehicle_speed_mph", "steering_wheel_position_deg", "lateral_acceleration")

# Case-insensitive path patterns that include a video in the study or exclude it.
VIDEO_INCLUDE = "ct6|cadillac"
VIDEO_EXCLUDE = "cadillac_ttc_baselines"

# The columns of a per-epoch telemetry file, in order.
CLIP_COLUMNS = (
    "ts_micro",
    "vehicle_speed_mph",
    "steering_wheel_position_deg",
    "automation_level",
    "lateral_acceleration",
)

# The file name suffix for label files, and the null marker in CSV files.
LABEL_SUFFIX = "_glance"
NULL_TEXT = "NA"


@dataclass(frozen=True)
class Folders:
    """The study's folder paths, as they appear in the file listing."""

    coded_labels: str = "/coded/glance_10hz"
    coded_telemetry: str = "/coded/can_10hz"
    clips: str = "/clips"
    baseline_clips: str = "/clips/ct6_baseline"
    trip_videos: str = "/raw/vids"
    second_pass_exports: str = "/exports/second_pass"
    delivery: str = "/delivery"
    review: str = "/review"
    inbox: str = "/inbox"

    @property
    def roster(self) -> str:
        """The folder whose files define which epochs are delivered."""
        return self.delivered_videos(2)

    @property
    def review_sources(self) -> dict[str, str]:
        """The four folders that must each contain a file for an epoch under review."""
        return {
            "can": f"{self.review}/can",
            "old": f"{self.review}/annotation/archive/previous",
            "new": f"{self.review}/annotation/archive/new",
            "mediation": f"{self.review}/annotation",
        }

    def delivered_videos(self, panels: int) -> str:
        return f"{self.delivery}/videos/{panels}-panel"


FOLDERS = Folders()

# Delivery subfolders that should each contain a file for every epoch on the roster.
DELIVERED_CLIPS = "can/30hz"
DELIVERED_CODED_TELEMETRY = "can_10hz"
DELIVERED_CODED_LABELS = "annotation/previous_10hz"
DELIVERY_ASSETS = (
    "videos/4-panel",
    DELIVERED_CLIPS,
    DELIVERED_CODED_TELEMETRY,
    DELIVERED_CODED_LABELS,
    "annotation/previous_30hz",
    "annotation/new_30hz",
)
