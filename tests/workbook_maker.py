"""Build plain and password-protected .xlsx files according to the published format specifications."""

import base64
import datetime
import hashlib
import io
import itertools
import struct
import zipfile
from xml.sax.saxutils import escape

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
STYLES_XML = (
    '<numFmts><numFmt numFmtId="164" formatCode="dd\\ mmm\\ yyyy"/>'
    '<numFmt numFmtId="165" formatCode="[Red]&quot;IDR&quot;\\ #,##0.00"/></numFmts>'
    '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/>'
    '<xf numFmtId="165"/><xf numFmtId="20"/></cellXfs>'
)
COMPOUND_FILE_SIGNATURE = bytes.fromhex("d0cf11e0a1b11ae1")
END_OF_CHAIN = 0xFFFFFFFE
UNUSED = 0xFFFFFFFF
TABLE_SECTOR = 0xFFFFFFFD


def build_xlsx_package(
    sheet_data: str, shared_strings: str = "", properties: str = ""
) -> bytes:
    """Build a workbook from the row XML of its first sheet, which is stored as the second worksheet part."""

    def build_relationships_xml(*targets: tuple[str, str]) -> str:
        relationships = (
            f'<Relationship Id="r{i}" Type="{RELATIONSHIPS_NAMESPACE}/{rel_type}" Target="{target}"/>'
            for i, (rel_type, target) in enumerate(targets)
        )
        return f"<Relationships>{''.join(relationships)}</Relationships>"

    other_sheet_data = '<row r="1"><c r="A1"><v>404</v></c></row>'
    parts = {
        "_rels/.rels": build_relationships_xml(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook xmlns="{MAIN}" xmlns:r="{RELATIONSHIPS_NAMESPACE}">{properties}<sheets>'
        '<sheet name="First" sheetId="2" r:id="r1"/><sheet name="Other" sheetId="1" r:id="r0"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": build_relationships_xml(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("styles", "styles.xml"),
            ("sharedStrings", "strings.xml"),
        ),
        "xl/styles.xml": f'<styleSheet xmlns="{MAIN}">{STYLES_XML}</styleSheet>',
        "xl/strings.xml": f'<sst xmlns="{MAIN}">{shared_strings}</sst>',
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{MAIN}"><sheetData>{other_sheet_data}</sheetData></worksheet>',
        "xl/worksheets/sheet2.xml": f'<worksheet xmlns="{MAIN}"><sheetData>{sheet_data}</sheetData></worksheet>',
    }
    return zip_parts(parts)


def zip_parts(parts: dict[str, str]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def workbook(rows: list[tuple[int, list, list]], inline: bool = False) -> bytes:
    """Build a workbook whose first sheet contains the given ``(row_idx, cells, kinds)`` rows."""
    shared_strings = []

    def build_cell_xml(cell_ref: str, value: str, kind: str) -> str:
        if kind == "n":
            return f'<c r="{cell_ref}" s="3"><v>{value}</v></c>'
        if kind == "d":
            serial = (
                datetime.date.fromisoformat(value) - datetime.date(1899, 12, 30)
            ).days
            return f'<c r="{cell_ref}" s="{1 + serial % 2}"><v>{serial}</v></c>'
        runs = "".join(
            f"<r><t>{escape(run, {chr(13): '&#13;'})}</t></r>"
            for run in (value[:2], value[2:])
        )
        if inline:
            return f'<c r="{cell_ref}" t="inlineStr"><is>{runs}</is></c>'
        shared_strings.append(f"<si>{runs}</si>")
        return f'<c r="{cell_ref}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    def build_row_xml(row_idx: int, values: list, kinds: list) -> str:
        cells = zip(
            (f"{letter}{row_idx + 1}" for letter in "ABCDEFGHIJKLMNOP"), values, kinds
        )
        return f'<row r="{row_idx + 1}">{"".join(build_cell_xml(*cell) for cell in cells if cell[1] is not None)}</row>'

    sheet_data = "".join(itertools.starmap(build_row_xml, rows))
    return build_xlsx_package(sheet_data, "".join(shared_strings))


def build_text_workbook(grid: list[list[str]]) -> bytes:
    return workbook(
        [(row_idx, cells, ["s"] * len(cells)) for row_idx, cells in enumerate(grid)]
    )


def encrypt_workbook(
    spark, content: bytes, password: str, hash_name: str = "SHA512", key_bits: int = 256
) -> bytes:
    """Encrypt a workbook with ECMA-376 agile encryption. The salts and key are dummy test values."""
    key_size = key_bits // 8
    data_salt = b"d" * 16
    password_salt = b"l" * 16
    verifier = b"v" * 16
    data_key = bytes(range(key_size))

    def digest(value: bytes) -> bytes:
        return hashlib.new(hash_name, value).digest()

    def aes_encrypt(key: bytes, iv: bytes, data: bytes) -> bytes:
        crypto = spark._jvm.javax.crypto
        cipher = crypto.Cipher.getInstance("AES/CBC/NoPadding")
        cipher.init(
            1,
            crypto.spec.SecretKeySpec(key, "AES"),
            crypto.spec.IvParameterSpec(iv[:16]),
        )
        return bytes(cipher.doFinal(data + bytes(-len(data) % 16)))

    password_hash = digest(password_salt + password.encode("utf-16-le"))
    for iteration in range(50):
        password_hash = digest(struct.pack("<I", iteration) + password_hash)

    def encrypt_field(block_key: str, value: bytes) -> str:
        key = digest(password_hash + bytes.fromhex(block_key)).ljust(key_size, b"\x36")[
            :key_size
        ]
        return base64.b64encode(aes_encrypt(key, password_salt, value)).decode()

    def format_cipher_attributes(salt: bytes) -> str:
        return (
            f'keyBits="{key_bits}" cipherAlgorithm="AES" cipherChaining="ChainingModeCBC" '
            f'hashAlgorithm="{hash_name}" saltValue="{base64.b64encode(salt).decode()}"'
        )

    encryption_info = (
        f"<encryption><keyData {format_cipher_attributes(data_salt)}/><keyEncryptors><keyEncryptor>"
        f'<encryptedKey spinCount="50" {format_cipher_attributes(password_salt)} '
        f'encryptedVerifierHashInput="{encrypt_field("fea7d2763b4b9e79", verifier)}" '
        f'encryptedVerifierHashValue="{encrypt_field("d7aa0f6d3061344e", digest(verifier))}" '
        f'encryptedKeyValue="{encrypt_field("146e0be7abacd0d6", data_key)}"/></keyEncryptor></keyEncryptors></encryption>'
    )
    segments = (
        aes_encrypt(
            data_key,
            digest(data_salt + struct.pack("<I", segment_idx)),
            content[offset : offset + 4096],
        )
        for segment_idx, offset in enumerate(range(0, len(content), 4096))
    )
    return build_compound_file(
        {
            "EncryptionInfo": struct.pack("<HHI", 4, 4, 0x40)
            + encryption_info.encode(),
            "EncryptedPackage": struct.pack("<Q", len(content)) + b"".join(segments),
        }
    )


class _SectorAllocator:
    def __init__(self, size: int):
        self.size, self.data, self.table = size, b"", []

    def add(self, stream: bytes) -> int:
        start_sector = len(self.table)
        self.data += stream + bytes(-len(stream) % self.size)
        self.table += [
            *range(start_sector + 1, len(self.data) // self.size),
            END_OF_CHAIN,
        ]
        return start_sector


def _pack_uint32_array(values: list[int], count: int) -> bytes:
    return struct.pack(f"<{count}I", *values, *[UNUSED] * (count - len(values)))


def build_compound_file(streams: dict[str, bytes]) -> bytes:
    sectors = _SectorAllocator(512)
    mini_sectors = _SectorAllocator(64)

    def pack_directory_entry(
        name: str, object_type: int, start_sector: int, size: int
    ) -> bytes:
        encoded_name = name.encode("utf-16-le")
        return struct.pack(
            "<64sHB49xIQ",
            encoded_name,
            len(encoded_name) + 2,
            object_type,
            start_sector,
            size,
        )

    entries = [
        pack_directory_entry(
            name,
            2,
            (mini_sectors if len(stream) < 4096 else sectors).add(stream),
            len(stream),
        )
        for name, stream in streams.items()
    ]
    root_entry = pack_directory_entry(
        "Root Entry", 5, sectors.add(mini_sectors.data), len(mini_sectors.data)
    )
    mini_fat_start = sectors.add(_pack_uint32_array(mini_sectors.table, 128))
    directory_start = sectors.add(b"".join([root_entry, *entries]))
    used_count = len(sectors.table)
    fat_count = len(sectors.table) // 126 + 1
    fat_sectors = list(range(used_count, used_count + fat_count))
    fat = _pack_uint32_array(
        sectors.table + [TABLE_SECTOR] * fat_count, 128 * fat_count
    )
    # The header lists up to 109 FAT sectors. Any more are listed in a DIFAT sector at the end of the file.
    difat = (
        _pack_uint32_array(fat_sectors[109:], 127)
        + _pack_uint32_array([END_OF_CHAIN], 1)
        if fat_count > 109
        else b""
    )
    header_fields = (
        fat_count,
        directory_start,
        0,
        4096,
        mini_fat_start,
        1,
        used_count + fat_count if difat else END_OF_CHAIN,
    )
    header = struct.pack(
        "<8s16x5H10x8I",
        COMPOUND_FILE_SIGNATURE,
        62,
        3,
        0xFFFE,
        9,
        6,
        *header_fields,
        bool(difat),
    )
    return (
        header + _pack_uint32_array(fat_sectors[:109], 109) + sectors.data + fat + difat
    )
